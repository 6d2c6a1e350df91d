"""Patient referral network and geographic access analyses."""
