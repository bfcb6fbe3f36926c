SELECT * FROM (
    SELECT branch_id AS branch, loaded_at AS loaded, updated_at AS updated, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(labor_hrs = 0, 0, labor_hrs) AS labor_hrs,
                            if(distance_miles = 0, 0, distance_miles) AS distance_miles)
          FROM moves))
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (branch, loaded, updated))))
