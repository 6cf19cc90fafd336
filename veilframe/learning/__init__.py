"""Machine learning models that complement rule-based detection."""
