WITH weeks AS (
    SELECT date_trunc('week', record_day)::DATE AS week_start,
           count(*) AS readings, avg(score) AS mean_score, list(score) AS scores
    FROM readings
    GROUP BY 1
),
curves AS (
    SELECT * EXCLUDE (scores),
           list_transform(range(-49, 51),
               lambda edge: len(list_filter(scores, lambda score: score < edge)) / readings) AS shares
    FROM weeks
)
SELECT this.week_start, this.readings, this.mean_score,
       this.mean_score - past.mean_score AS mean_shift,
       list_max(list_transform(this.shares, lambda share, place: abs(share - past.shares[place])))
           AS distance
FROM curves AS this LEFT JOIN curves AS past ON past.week_start = this.week_start - 7
