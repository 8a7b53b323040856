-- customers with a negative balance
SELECT c_custkey, c_acctbal FROM customer WHERE c_acctbal IS NOT NULL AND NOT isnan(c_acctbal) AND c_acctbal < 0
