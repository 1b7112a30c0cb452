WITH {scored_rows}
SELECT 'Extraversion' AS trait, Extraversion AS value, CAST(count(*) AS BIGINT) AS n FROM scored GROUP BY 2
UNION ALL SELECT 'Agreeableness', Agreeableness, count(*) FROM scored GROUP BY 2
UNION ALL SELECT 'Conscientiousness', Conscientiousness, count(*) FROM scored GROUP BY 2
UNION ALL SELECT 'Emotional_Stability', Emotional_Stability, count(*) FROM scored GROUP BY 2
UNION ALL SELECT 'Openness_to_Experiences', Openness_to_Experiences, count(*) FROM scored GROUP BY 2
