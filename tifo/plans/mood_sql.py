"""DuckDB SQL stating what the crowd mood jobs return."""

SCORE = """CASE trim(emotion) WHEN 'Angry' THEN 10 WHEN 'Disgust' THEN 5 WHEN 'Fear' THEN 20 WHEN 'Happy' THEN 100
  WHEN 'Neutral' THEN 50 WHEN 'Sad' THEN 20 WHEN 'Surprise' THEN 80 ELSE 50 END"""

MOOD_INDEX_SQL = f"""
WITH m AS (SELECT match_id, count(*)::BIGINT AS n_faces, coalesce(avg({SCORE}), 0) AS mood,
                  avg(confidence) AS mean_confidence FROM face_detections GROUP BY match_id)
SELECT match_id, n_faces, mood,
       CASE WHEN mood < 30 THEN 'low' WHEN mood < 50 THEN 'moderate' WHEN mood < 70 THEN 'high'
            ELSE 'euphoric' END AS band, mean_confidence
FROM m
"""

EMOTION_DISTRIBUTION_SQL = """
WITH e AS (SELECT * FROM (VALUES ('Angry'), ('Disgust'), ('Fear'), ('Happy'), ('Neutral'), ('Sad'), ('Surprise'))
           v(emotion)),
t AS (SELECT match_id, count(*) AS total FROM face_detections GROUP BY match_id),
c AS (SELECT t.match_id, e.emotion, t.total,
             (SELECT count(*) FROM face_detections f WHERE f.match_id = t.match_id AND trim(f.emotion) = e.emotion)
               AS cnt
      FROM t CROSS JOIN e),
a AS (SELECT match_id, emotion, cnt, total FROM c
      UNION ALL
      SELECT match_id, 'negative', sum(cnt), any_value(total) FROM c
      WHERE emotion IN ('Angry', 'Disgust', 'Fear', 'Sad') GROUP BY match_id)
SELECT match_id, emotion, cnt::BIGINT AS count, cnt / total AS share FROM a
"""
