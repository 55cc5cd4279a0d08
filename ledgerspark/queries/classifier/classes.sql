SELECT * FROM (VALUES
    (0, 'Food'), (1, 'Personal & Miscellaneous'), (2, 'Savings & Investments'), (3, 'Entertainment'),
    (4, 'Education'), (5, 'Living Expenses'), (6, 'Transportation'), (7, 'Healthcare'), (8, 'Travel')
) AS named (class_num, category)
