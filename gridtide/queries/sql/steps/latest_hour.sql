SELECT * FROM history WHERE ts = (SELECT max(ts) FROM history)
