-- Well-formed poll lines split into stamp, key and untrimmed payload.
SELECT poll_id, stamp, k AS key, payload FROM classified WHERE reason IS NULL
