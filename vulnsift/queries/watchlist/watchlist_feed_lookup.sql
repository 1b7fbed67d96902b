-- uses: feed_holdings
SELECT team_id, watchlist.cve_id, feed, count(DISTINCT watch_id) AS n_listings
FROM watchlist JOIN feed_holdings USING (cve_id)
GROUP BY ALL
