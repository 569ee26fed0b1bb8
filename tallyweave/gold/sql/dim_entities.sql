SELECT md5(entity_id) AS entity_key, entity_id, entity_name, country, currency AS functional_currency
FROM companies
