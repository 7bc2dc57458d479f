SELECT *,
       CASE WHEN anomaly_score > 0.5
            THEN printf('Activity %.0f is %.0f%% %s baseline %.0f', round_even(current_activity, 0),
                        round_even(100 * anomaly_score, 0), if(pct_deviation > 0, 'above', 'below'),
                        round_even(baseline_activity, 0))
            ELSE printf('Activity %.0f within normal range of baseline %.0f',
                        round_even(current_activity, 0), round_even(baseline_activity, 0))
       END AS reason
FROM anomaly_scores
