-- The least row of each order line, and how many others it had.
SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) - 1 AS n_removed
FROM lineitem
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY lineitem) = 1
