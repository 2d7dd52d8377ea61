-- A statement in upper case without its literals, comments and double quotes.
translate(replace(regexp_replace(statement_string, '(?s)''[^'']*''|/\*.*?\*/|--[^\n]*', ' ', 'g'), '"', ''),
          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
