-- uses: sound_headers
-- Each spelling of a phase, with its normal forms and its games.
SELECT raw_phase, label, upper(label) AS phase, bucket, count(*) AS games
FROM sound_headers
GROUP BY raw_phase, label, bucket
