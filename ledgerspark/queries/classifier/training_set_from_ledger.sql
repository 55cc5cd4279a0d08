SELECT id, description, category, class_num FROM ledger JOIN {{classes}} USING (category) WHERE description IS NOT NULL
