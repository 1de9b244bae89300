"""Jobs that return the intermediate result of each standard report step without saving any output.

Use them to debug an unexpected figure by finding the step that dropped, merged or modified the rows.
"""
