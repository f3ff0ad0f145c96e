-- The portable random values, recomputed from the key alone.
SELECT o_orderkey,
       (('0x' || md5(o_orderkey::VARCHAR)[:12])::BIGINT % 15001 % 15000)::FLOAT AS randomised,
       array_to_string(list_transform(range(1, 51), lambda k:
           'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'[
               ('0x' || md5(o_orderkey || ':' || k)[:12])::BIGINT % 52 + 1]
       ), '') AS random_string
FROM orders
