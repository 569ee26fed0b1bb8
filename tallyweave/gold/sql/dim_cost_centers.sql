SELECT md5(cost_center_id) AS cost_center_key, cost_center_id, cost_center_name
FROM centers
