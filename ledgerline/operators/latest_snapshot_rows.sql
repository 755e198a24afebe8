SELECT * FROM prepared WHERE retrieved_on = (SELECT max(retrieved_on) FROM prepared)
