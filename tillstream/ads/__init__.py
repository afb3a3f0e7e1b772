"""Ad click analytics: daily caps, counts per province, attribution and fraud detection."""
