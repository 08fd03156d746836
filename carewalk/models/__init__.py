"""Models learned from the referral graph."""
