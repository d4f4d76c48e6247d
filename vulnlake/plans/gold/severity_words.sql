-- The words that name a severity, with the label and the rank that each stands for.
SELECT *
FROM (VALUES ('low', 'low', 1), ('moderate', 'moderate', 2), ('medium', 'moderate', 2),
             ('high', 'high', 3), ('critical', 'critical', 4)) AS words (word, label, label_rank)
