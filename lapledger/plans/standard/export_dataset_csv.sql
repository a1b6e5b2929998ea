-- The files hold exactly the rows of the tables.
-- uses: rebuild_dataset
SELECT * FROM rebuild_dataset
