"""Models fitted to historical deliveries. Each is trained on earlier days and evaluated on the last week."""
