"""Read-only reports on delivery items, labels, published runs and served predictions."""
