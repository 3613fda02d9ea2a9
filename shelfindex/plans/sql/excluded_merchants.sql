SELECT DISTINCT id_comercio::BIGINT AS merchant_id FROM chain_names WHERE is_excluded
