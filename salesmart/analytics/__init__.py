"""Reports on stored sales and customers. Each function takes DataFrames and returns a DataFrame."""
