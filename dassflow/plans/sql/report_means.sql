avg(depression_score) AS avg_depression_score, avg(anxiety_score) AS avg_anxiety_score,
  avg(stress_score) AS avg_stress_score, avg(Extraversion) AS avg_Extraversion,
  avg(Agreeableness) AS avg_Agreeableness, avg(Conscientiousness) AS avg_Conscientiousness,
  avg(Emotional_Stability) AS avg_Emotional_Stability, avg(Openness_to_Experiences) AS avg_Openness_to_Experiences,
  avg(age) AS avg_age, avg(familysize) AS avg_familysize, avg(introelapse) AS avg_introelapse,
  avg(testelapse) AS avg_testelapse, avg(surveyelapse) AS avg_surveyelapse, avg(hand) AS avg_hand,
  avg(source) AS avg_source, avg(urban) AS avg_urban, avg(uniquenetworklocation) AS avg_uniquenetworklocation,
  avg(screensize) AS avg_screensize, avg(voted) AS avg_voted
