"""Campaign analytics: funnels, engagement, response times, repeat reminders and bounded-memory approximations."""
