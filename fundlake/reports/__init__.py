"""The ten standard reports on fund size, returns, costs, investor activity and compliance."""
