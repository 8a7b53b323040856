-- (order, line) pairs on more than one line
SELECT l_orderkey, l_linenumber, count(*)::BIGINT AS occurrence_count FROM lineitem
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
