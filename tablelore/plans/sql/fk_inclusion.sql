WITH found(name, value) AS (
    SELECT 'moves.shipper_id', shipper_id FROM moves
    UNION ALL SELECT 'moves.branch_id', branch_id FROM moves
    UNION ALL SELECT 'shippers.shipper_id', shipper_id FROM shippers
    UNION ALL SELECT 'shippers.referrer_id', referrer_id FROM shippers
    UNION ALL SELECT 'shippers.home_branch_id', home_branch_id FROM shippers
    UNION ALL SELECT 'branches.branch_id', branch_id FROM branches
    UNION ALL SELECT 'branches.parent_branch_id', parent_branch_id FROM branches
    UNION ALL SELECT 'lineitem.l_orderkey', l_orderkey FROM lineitem
    UNION ALL SELECT 'orders.o_orderkey', o_orderkey FROM orders
    UNION ALL SELECT 'orders.o_custkey', o_custkey FROM orders
    UNION ALL SELECT 'customer.c_custkey', c_custkey FROM customer),
links(child_column, parent_column) AS (VALUES
    ('moves.shipper_id', 'shippers.shipper_id'), ('shippers.referrer_id', 'shippers.shipper_id'),
    ('moves.branch_id', 'branches.branch_id'), ('shippers.home_branch_id', 'branches.branch_id'),
    ('branches.parent_branch_id', 'branches.branch_id'),
    ('lineitem.l_orderkey', 'orders.o_orderkey'), ('orders.o_custkey', 'customer.c_custkey'))
SELECT child_column, parent_column,
       count(child.value) AS child_rows, count(DISTINCT child.value) AS child_values,
       count(child.value) FILTER (parent.value IS NULL) AS orphan_rows,
       count(DISTINCT child.value) FILTER (parent.value IS NULL) AS orphan_values,
       1 - orphan_values / nullif(child_values, 0) AS inclusion, orphan_rows = 0 AS holds
FROM links
LEFT JOIN found child ON child.name = child_column
LEFT JOIN (SELECT DISTINCT * FROM found) parent
    ON parent.name = parent_column AND parent.value = child.value
GROUP BY child_column, parent_column
