"""Models trained on sales data: forecasting, segmentation, estimation and recommendations."""
