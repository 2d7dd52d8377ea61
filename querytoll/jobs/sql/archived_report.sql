$expensive_statement_report
