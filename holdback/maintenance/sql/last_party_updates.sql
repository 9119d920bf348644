-- The update that takes effect last for each party.
SELECT * FROM party_updates
QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY changed_at DESC, update_id DESC) = 1
