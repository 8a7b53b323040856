-- lines shipped before their order date
SELECT l.l_orderkey, l.l_linenumber, o.o_orderdate, l.l_shipdate,
       date_diff('day', CAST(o.o_orderdate AS DATE), CAST(l.l_shipdate AS DATE))::BIGINT AS days_variance
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE l.l_shipdate < o.o_orderdate
