-- uses: scores(ablated_submissions)
SELECT
    less.signal_name,
    count(*) FILTER (less.signals != whole.signals) AS n_on,
    count(*) FILTER (less.signals != whole.signals AND less.Sum_of_Flagging_Sources = 0) AS n_alone,
    count(*) FILTER (less.temporal_score < whole.temporal_score) AS n_score_lowered,
    count(*) FILTER (less.temporal_severity != whole.temporal_severity) AS n_severity_lowered
FROM scores_of_ablated_submissions AS less JOIN scores_of_ablated_submissions AS whole USING (row_id)
WHERE whole.signal_name = 'none' AND less.signal_name != 'none'
GROUP BY ALL
