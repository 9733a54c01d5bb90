"""Analytics on the silver tables: SIP schedules, commissions, gains, households and estimates."""
