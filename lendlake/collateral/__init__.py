"""Sale allocation and recovery reporting for repossessed cars."""
