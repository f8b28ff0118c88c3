WITH rates AS (
    SELECT * FROM (
__RULE_FAILURE_RATES__
    )
),
flagged AS (
    SELECT r.*, d.seq, coalesce(r.failure_rate > :threshold, false) AS above
    FROM rates r JOIN done_runs d USING (run_id)
),
walked AS (
    SELECT *, lag(above) OVER (PARTITION BY feed, rule ORDER BY seq) AS prev_above FROM flagged
)
SELECT run_id, feed, rule, failure_rate, coalesce(NOT prev_above, true) AS first_breach
FROM walked WHERE above
