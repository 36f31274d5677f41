"""Models trained on warehouse data: recovery scoring, debtor segmentation and outlier detection."""
