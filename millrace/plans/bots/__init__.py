"""Bot detection based on behaviour in e-commerce sessions."""
