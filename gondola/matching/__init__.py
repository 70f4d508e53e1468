"""Entity resolution for the product and store dimensions."""
