-- uses: signal_values
SELECT
    a.signal AS signal_a,
    b.signal AS signal_b,
    count(*) FILTER (a.is_on) AS n_a,
    count(*) FILTER (b.is_on) AS n_b,
    count(*) FILTER (a.is_on AND b.is_on) AS n_both,
    n_both / nullif(count(*) FILTER (a.is_on OR b.is_on), 0) AS jaccard
FROM signal_values AS a JOIN signal_values AS b ON a.CVE_ID = b.CVE_ID AND a.signal < b.signal
GROUP BY a.signal, b.signal
