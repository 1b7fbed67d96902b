-- uses: feed_mentions, kev_load, epss_load
-- The ids of each of the eight intelligence feeds, with the date of its data.
SELECT feed, CVE_ID, {run_date} AS data_date FROM feed_mentions
UNION ALL SELECT 'kev', CVE_ID, data_date FROM kev_load
UNION ALL SELECT 'epss', CVE_ID, data_date FROM epss_load
