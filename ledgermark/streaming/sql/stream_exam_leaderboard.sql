FROM {{exam_leaderboard}}
