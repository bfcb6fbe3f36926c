SELECT row_id, table_id,
       row_number() OVER (PARTITION BY table_id ORDER BY draw, row_id)::INT AS sample_rank, cells
FROM (SELECT *, ('0x' || md5(row_id::VARCHAR)[:8])::BIGINT AS draw FROM warehouse_rows)
WHERE draw % 100 < 5
QUALIFY sample_rank <= 100
