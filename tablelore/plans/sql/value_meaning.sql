-- uses: _listed_values
SELECT table_id, ordinal_position, column_name, value_rank, cell_value, frequency,
       coalesce(
           CASE WHEN NOT is_branch_table THEN NULL
                WHEN 'state' IN name THEN coalesce(state_meaning, cell_value || ' Territory')
                WHEN 'city' IN name THEN coalesce(city_meaning, cell_value || ' Location')
                WHEN 'active' IN name
                THEN if(cell_value IN ('false', '0'), 'Inactive Branch', 'Active Branch')
                WHEN 'leads' IN name THEN if(cell_value IN ('false', '0'), 'No Leads', 'Handles Leads')
                WHEN 'time_zone' IN name THEN
                    CASE WHEN cell_value = '-8' THEN 'Pacific Time'
                         WHEN cell_value = '-7' THEN 'Mountain Time'
                         WHEN cell_value = '-6' THEN 'Central Time'
                         WHEN cell_value = '-5' THEN 'Eastern Time'
                         WHEN regexp_full_match(cell_value, '[+-][0-9]+') THEN 'GMT' || cell_value
                         WHEN regexp_full_match(cell_value, '[0-9]+') THEN 'GMT+' || cell_value END
                WHEN 'id' IN name THEN 'Branch #' || cell_value END,
           CASE WHEN cell_value = 'true' THEN 'True Value'
                WHEN cell_value = 'false' THEN 'False Value'
                WHEN regexp_full_match(cell_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'Number ' || cell_value
                ELSE cell_value[:15] || ' Value' END) AS business_meaning
FROM _listed_values
