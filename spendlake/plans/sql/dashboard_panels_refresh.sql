SELECT * FROM ${panel_history}
