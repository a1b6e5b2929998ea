-- The match keys of each driver who has a full name.
-- uses: name_keys
SELECT driver_id, folded_key, ascii_key
FROM drivers
JOIN name_keys ON name = forename || ' ' || surname
