"""Machine learning jobs: imputation, forecasting, clustering and similarity search."""
