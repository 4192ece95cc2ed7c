-- Every distinct row of the table or the batch.
SELECT * FROM box_scores UNION SELECT * FROM box_score_batch
