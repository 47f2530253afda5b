-- Stored area members no fact uses.
SELECT state_id, rtrim(state_name) AS state_name FROM state_dim
WHERE state_id NOT IN (SELECT state_id FROM birth_fact)
