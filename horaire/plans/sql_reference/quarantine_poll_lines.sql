-- Lines failing the line rule, with the reason.
SELECT poll_id, received_at, text, reason FROM classified WHERE reason IS NOT NULL
