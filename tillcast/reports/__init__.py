"""Dashboard reports over the products, sales and inventory tables."""
