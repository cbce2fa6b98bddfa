SELECT * FROM listens WHERE ts BETWEEN 0 AND 4102444799
