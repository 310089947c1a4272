-- uses: channel_baseline
SELECT * FROM channel_baseline ORDER BY revenue DESC NULLS LAST, channel ASC LIMIT 10
