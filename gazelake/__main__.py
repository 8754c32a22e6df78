from gazelake.cli import main

main()
