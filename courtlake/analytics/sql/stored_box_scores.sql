-- The box-score table as it is stored.
SELECT * FROM box_scores
