"""Graph analyses: patient identity resolution and provider handover networks."""
