"""Models trained on panel data. Training and scoring both run on Spark, without Python workers."""
