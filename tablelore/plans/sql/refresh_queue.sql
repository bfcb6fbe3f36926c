-- uses: _current_tables
SELECT table_id, database_name, table_name, changed_at, described_at,
       if(described_at IS NULL, 'undescribed', 'stale') AS reason,
       row_number() OVER (PARTITION BY database_name
                          ORDER BY changed_at DESC, table_name, table_id)::INT AS queue_position
FROM _current_tables
LEFT JOIN (SELECT full_table_name, max(created_at) AS described_at
           FROM stored_datasets GROUP BY ALL) USING (full_table_name)
WHERE described_at IS NULL OR described_at < changed_at
