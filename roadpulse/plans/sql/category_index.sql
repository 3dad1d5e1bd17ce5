SELECT * FROM category_index
