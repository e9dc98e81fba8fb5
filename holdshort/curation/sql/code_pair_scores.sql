SELECT old_code,
       row_number() OVER (PARTITION BY old_code ORDER BY round(score, 9) DESC, iata_code)::INT
           AS position,
       iata_code, old_distances, old_volume, score, containment, vol_sim
FROM all_code_pairs
QUALIFY position <= 3
