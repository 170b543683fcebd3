"""Models trained on stored sales data. Each is fitted on Spark and scores every row."""
