SELECT * FROM (VALUES ('datetime', 2::BIGINT), ('numeric', 9::BIGINT), ('text', 9::BIGINT)) t(type_class, n)
