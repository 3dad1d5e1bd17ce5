SELECT * FROM train_test_split
