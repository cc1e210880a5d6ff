-- Age and workclass of every train row under new names.
SELECT age AS f1, workclass AS f2 FROM census_train
