-- Every row of the fact table.
SELECT * FROM food_facts
